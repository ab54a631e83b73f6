WITH places AS (SELECT rule_id, maps_to, lower(term) AS term FROM match_rules WHERE rule_set = 'place'),
texts AS (
    SELECT lower(location) AS location_text, count(*) AS row_count FROM {{tidy_sightings}} GROUP BY 1
), unmapped AS (
    FROM texts
    WHERE location_text <> 'cambodia' AND NOT regexp_matches(location_text, 'remote|multiple provinces')
      AND NOT EXISTS (FROM places WHERE contains(location_text, term))
), distances AS (
    -- levenshtein counts bytes, so wide characters are first replaced by capitals, which lower-case text lacks.
    SELECT location_text, rule_id, maps_to, regexp_replace(term, '[[:ascii:]]', '', 'g') AS wide,
           levenshtein(regexp_replace(translate(location_text, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXY'), '[^[:ascii:]]', 'Z', 'g'),
                       translate(term, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXY')) AS distance
    FROM unmapped JOIN places ON abs(length(location_text) - length(term)) <= 2
)
SELECT location_text, row_count, first(maps_to ORDER BY distance, rule_id) AS suggested_place,
       min(distance)::INTEGER AS edit_distance
FROM unmapped LEFT JOIN (FROM distances WHERE distance <= 2) USING (location_text)
GROUP BY 1, 2
