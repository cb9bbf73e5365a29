-- uses: scored_standard
SELECT * EXCLUDE (health_category, health_color) FROM scored_standard
