WITH cleaned AS (
    SELECT id,
        [
            nullif(translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            FOR part IN [customer_first_name, customer_last_name, customer_address]
        ] AS parts,
        parts[1] || ' ' || parts[2] AS name
    FROM current_customer
),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
neighbours AS (
    SELECT a.id AS customer_a, b.id AS customer_b, a.name AS name_a, b.name AS name_b,
        array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes
    FROM cleaned a
    JOIN cleaned b ON a.parts[3] = b.parts[3] AND a.id < b.id
)
SELECT customer_a, customer_b,
    levenshtein(translate(name_a, alphabet, single_bytes), translate(name_b, alphabet, single_bytes))::INT AS distance
FROM neighbours
WHERE distance <= 2
