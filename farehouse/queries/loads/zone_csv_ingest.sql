-- Every line of the hand-edited lookup with its status and fields.
WITH split AS (
    SELECT
        line_no,
        line_text,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){3}') AS is_whole,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM zone_csv_lines
),
checked AS (
    SELECT
        line_no,
        CASE
            WHEN regexp_full_match(coalesce(line_text, ''), ' *') THEN 'blank'
            WHEN NOT is_whole THEN 'malformed'
            WHEN fields[1] = 'LocationID' THEN 'header'
            WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,18}') THEN 'bad_id'
        END AS fault,
        if(fault IS NULL, fields, NULL) AS kept
    FROM split
)
SELECT
    line_no,
    coalesce(
        fault,
        if(line_no = min(line_no) OVER (PARTITION BY kept[1]::BIGINT), 'loaded', 'repeated')
    ) AS status,
    kept[1]::BIGINT AS LocationID,
    kept[2] AS Borough,
    kept[3] AS Zone,
    kept[4] AS service_zone
FROM checked
