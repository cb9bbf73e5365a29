-- uses: column_backfill
SELECT * EXCLUDE (health_category) FROM column_backfill
