-- The skills found in each row of a relation `texts` (id, text) that the including statement defines.
WITH wrapped AS MATERIALIZED (
    SELECT id, text, regexp_replace(' ' || lower(text) || ' ', '([^\pL\pN_])', chr(1) || '\1' || chr(2), 'g') AS wrapped_text
    FROM texts
), hits AS MATERIALIZED (
    FROM wrapped JOIN {{skill_patterns}} ON contains(wrapped_text, wrapped_term)
)
SELECT id, list(skill ORDER BY place) AS found
FROM (SELECT DISTINCT id, skill, place FROM hits WHERE if(match_mode = 'joined', regexp_matches(text, joined_pattern), true))
GROUP BY id
