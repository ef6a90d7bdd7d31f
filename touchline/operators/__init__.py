"""DataFrame operators: rating history and as-of lookups, the club-country
join, rating backfill, curation, the interval lookup used by streams, and
table profiling."""
