, texts AS (
    SELECT source_file AS source, 'supplemental' AS roll, coalesce(parid, '') AS raw_parid, rectype AS kind,
           [parid, boro, block, lot, taxyr] AS required, fmv, '' AS assessed_av, '' AS exempt_av
    FROM raw
    UNION ALL
    SELECT 'AVROLL', 'assessment', coalesce(parid, ''), '1', [parid, boro, block, lot, taxyr], fmv, assessed_av, exempt_av
    FROM av_fields WHERE coalesce(easement, '') = ''
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY roll, raw_parid, kind) AS n,
           [CASE WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+') THEN trim(x, ' ') END FOR x IN required] AS numbers,
           [CASE WHEN coalesce(trim(x, ' '), '') = '' THEN '0' WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+') THEN trim(x, ' ') END
            FOR x IN [fmv, assessed_av, exempt_av]] AS amounts
    FROM texts
),
problems AS (
    SELECT source, raw_parid, 'bad_number' AS problem FROM judged
    WHERE TRY_CAST(numbers[1] AS BIGINT) IS NULL OR TRY_CAST(numbers[2] AS SMALLINT) IS NULL OR TRY_CAST(numbers[3] AS INTEGER) IS NULL
       OR TRY_CAST(numbers[4] AS INTEGER) IS NULL OR TRY_CAST(numbers[5] AS SMALLINT) IS NULL
       OR TRY_CAST(amounts[1] AS BIGINT) IS NULL OR TRY_CAST(amounts[2] AS BIGINT) IS NULL OR TRY_CAST(amounts[3] AS BIGINT) IS NULL
    UNION ALL
    SELECT source, raw_parid, 'repeated' FROM judged WHERE kind = '1' AND n > 1
    UNION ALL
    SELECT source, raw_parid, 'too_many_units' FROM judged WHERE kind IS DISTINCT FROM '1' AND n > 9999
)
SELECT source, raw_parid, problem, count(*) AS row_count FROM problems GROUP BY ALL
