-- uses: scored_standard
SELECT * EXCLUDE (health_category) FROM scored_standard
