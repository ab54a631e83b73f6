-- Each skill rule with its skill's place in the vocabulary, and what to look for in a text whose
-- non-word characters are each wrapped in chr(1) and chr(2).
SELECT maps_to AS skill, min(rule_id) OVER (PARTITION BY maps_to) AS place, match_mode,
       chr(2) || regexp_replace(lower(if(match_mode = 'joined', split_part(term, ' ', 1), term)),
                                '([^\pL\pN_])', chr(1) || '\1' || chr(2), 'g')
              || if(match_mode = 'word', chr(1), '') AS wrapped_term,
       '(?i)(^|[^\pL\pN_])\Q' || replace(term, ' ', '\E[\pZ\t-\r\x1c-\x1f\x85]*\Q') || '\E($|[^\pL\pN_])' AS joined_pattern
FROM match_rules
WHERE rule_set = 'skill'
