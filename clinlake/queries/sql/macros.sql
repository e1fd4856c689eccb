-- A text as JSON, null if it is not valid.
CREATE MACRO as_json(x) AS CASE WHEN json_valid(x) THEN CAST(x AS JSON) END;
-- The elements of a JSON array; none for any other value.
CREATE MACRO elements(x) AS CASE WHEN json_type(x) = 'ARRAY' THEN json_extract(x, '$[*]') ELSE [] END;
-- The length of a document's entry array, null if it has none.
CREATE MACRO count_entries(x) AS CASE WHEN json_type(x, '$.entry') = 'ARRAY'
    THEN json_array_length(x, '$.entry')::BIGINT END;
-- A JSON scalar as text, numbers without trailing zeros.
CREATE MACRO as_text(x) AS CASE
    WHEN json_type(x) = 'DOUBLE' THEN regexp_replace(x ->> '$', '\.0$', '')
    WHEN json_type(x) NOT IN ('OBJECT', 'ARRAY') THEN x ->> '$' END;
-- A text as a decimal number.
CREATE MACRO as_number(x) AS CASE WHEN regexp_full_match(x, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
    THEN TRY_CAST(x AS DOUBLE) END;
-- An ISO 8601 text as the wall clock written.
CREATE MACRO wall_time(x) AS CASE
    WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?(Z|[-+]\d{2}:\d{2})?)?')
    THEN TRY_CAST(regexp_replace(x, '(Z|[-+]\d{2}:\d{2})$', '') AS TIMESTAMP) END;
-- The id in a reference string.
CREATE MACRO ref_id(x) AS CASE
    WHEN starts_with(x, 'urn:uuid:') THEN substr(x, 10) WHEN contains(x, '/') THEN split_part(x, '/', 2) ELSE x END;
-- The display of a CodeableConcept, else its text.
CREATE MACRO concept_label(x) AS coalesce(as_text(x -> '$.coding[0].display'), as_text(x -> '$.text'));
-- The MD5 of a list of texts joined by '|'.
CREATE MACRO digest(x) AS md5(array_to_string(list_transform(x, lambda part: coalesce(part, '')), '|'));
