-- Of all texts that any job reads as JSON, those that are exactly one standard value.
-- json_valid alone would let trailing commas and other spellings of NaN and Infinity pass.
SELECT text, json_type(text) = 'OBJECT' AS is_object
FROM (
    SELECT text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS outline
    FROM (
        SELECT text FROM decoded_messages
        UNION SELECT regexp_replace(text, '^\x{FEFF}', '') FROM decoded_messages
        UNION SELECT stripped FROM stripped_lines
        UNION SELECT text FROM fragments
    )
)
WHERE json_valid(text)
  AND NOT regexp_matches(outline, ',\s*[\]}]')
  AND regexp_full_match(outline, '([\s\d"{}\[\],:.eE+-]|true|false|null|NaN|Infinity)*')
  AND NOT contains(outline, '-NaN')
