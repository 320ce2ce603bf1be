-- The terms that every cross-check builds on, in DuckDB's dialect.
-- DuckDB divides decimals as doubles, so means and rates are cut after five places in whole
-- numbers (`ticks` is a ratio in ten-thousandths) and then rounded by the cast to four.
WITH tokens AS (
    -- The spellings of a missing value.
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
),
measures AS (
    SELECT 'READM-30-' || measure_code || '-HRRP' AS measure_id, *
    FROM (VALUES ('AMI', 'Heart attack'),
                 ('CABG', 'Coronary artery bypass graft surgery'),
                 ('COPD', 'Chronic obstructive pulmonary disease'),
                 ('HF', 'Heart failure'),
                 ('HIP-KNEE', 'Hip/knee replacement'),
                 ('PN', 'Pneumonia')) AS known(measure_code, condition_name)
),
result_text AS (
    SELECT from_feed, line_no, record_id, delivery_id, issued_at, received_at,
           CASE WHEN NOT list_contains(missing, COLUMNS('facility|state|measure|number|footnote|readmission|date'))
                THEN COLUMNS('facility|state|measure|number|footnote|readmission|date') END
    FROM (SELECT false AS from_feed, * FROM readmission_results
          UNION ALL BY NAME
          SELECT true AS from_feed, * FROM result_feed), tokens
),
result_shapes AS (
    SELECT *,
           nullif(regexp_extract(COLUMNS('number_of_.*|footnote'), '^ *([+-]?[0-9]+)(\.0+)? *$', 1), '') AS "whole_\0",
           nullif(regexp_extract(COLUMNS('(.*)_readmission_rat.*'), '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1), '') AS "\1",
           try_strptime(regexp_extract(COLUMNS('(.*)_date'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%m/%d/%Y')
               AS "\1_day"
    FROM result_text
),
result_values AS (
    SELECT from_feed, line_no, record_id, delivery_id, issued_at, received_at,
           facility_name, facility_id, state, measure_id,
           try_cast(whole_number_of_discharges AS INTEGER) AS number_of_discharges,
           try_cast(whole_footnote AS SMALLINT) AS footnote,
           try_cast(excess AS DECIMAL(7,4)) AS excess_readmission_ratio,
           try_cast(predicted AS DECIMAL(7,4)) AS predicted_readmission_rate,
           try_cast(expected AS DECIMAL(7,4)) AS expected_readmission_rate,
           try_cast(whole_number_of_readmissions AS INTEGER) AS number_of_readmissions,
           CASE WHEN year(start_day) >= 1900 THEN start_day::DATE END AS start_date,
           CASE WHEN year(end_day) >= 1900 THEN end_day::DATE END AS end_date,
           CASE WHEN try_cast(excess AS DECIMAL(7,4)) IS NOT NULL THEN excess::DOUBLE END AS exact_ratio,
           CASE WHEN try_cast(predicted AS DECIMAL(7,4)) IS NOT NULL THEN predicted::DOUBLE END AS exact_predicted,
           CASE WHEN try_cast(expected AS DECIMAL(7,4)) IS NOT NULL THEN expected::DOUBLE END AS exact_expected,
           sent.number_of_readmissions IS NOT DISTINCT FROM 'Too Few to Report' AS is_suppressed,
           list_count([sent.number_of_discharges, sent.footnote, sent.excess_readmission_ratio,
                       sent.predicted_readmission_rate, sent.expected_readmission_rate, sent.start_date,
                       sent.end_date, nullif(sent.number_of_readmissions, 'Too Few to Report')]) AS cells_sent
    FROM result_shapes AS sent
),
all_results AS (
    SELECT *,
           excess_readmission_ratio IS NOT NULL AS is_reported,
           coalesce(excess_readmission_ratio > 1, false) AS is_penalized,
           (excess_readmission_ratio * 10000)::BIGINT AS ticks,
           cells_sent > list_count([number_of_discharges, footnote, exact_ratio, exact_predicted, exact_expected,
                                    number_of_readmissions, year(start_date), year(end_date)]) AS has_malformed,
           facility_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND NOT has_malformed
               AND coalesce(measure_id IN (SELECT measure_id FROM measures), false) AS is_loadable,
           (number_of_readmissions IS NOT NULL)::INT + is_suppressed::INT + (NOT is_reported)::INT AS buckets
    FROM result_values
),
results AS (SELECT * FROM all_results WHERE NOT from_feed),
feed AS (SELECT * FROM all_results WHERE from_feed),
records AS (SELECT DISTINCT * FROM feed),
hospital_text AS (
    SELECT from_feed, line_no, record_id, issued_at,
           CASE WHEN NOT list_contains(missing, COLUMNS(sent.* EXCLUDE (from_feed, line_no, record_id, issued_at)))
                THEN COLUMNS(sent.* EXCLUDE (from_feed, line_no, record_id, issued_at)) END
    FROM (SELECT false AS from_feed, * FROM hospital_info
          UNION ALL BY NAME
          SELECT true AS from_feed, * EXCLUDE (received_at) FROM hospital_feed) AS sent, tokens
),
all_hospitals AS (
    SELECT * EXCLUDE (rating) REPLACE (
               rating AS overall_rating,
               emergency_services IS NOT DISTINCT FROM 'Yes' AS emergency_services,
               try_cast(regexp_extract(dual_eligible_share, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(7,4))
                   AS dual_eligible_share),
           coalesce(rating NOT BETWEEN 1 AND 5, overall_rating <> 'Not Available', false) AS has_bad_rating
    FROM (SELECT *, try_cast(regexp_extract(overall_rating, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS SMALLINT) AS rating
          FROM hospital_text)
),
hospitals AS (SELECT * FROM all_hospitals WHERE NOT from_feed),
hospital_updates AS (SELECT * FROM all_hospitals WHERE from_feed),
facilities AS (
    SELECT * EXCLUDE (line_no, from_feed, record_id, issued_at, address, remarks, has_bad_rating)
    FROM (SELECT *, 'hospital_info' AS record_source FROM hospitals
          UNION ALL BY NAME
          SELECT line_no, facility_id, facility_name, state, 'hrrp_fallback' AS record_source FROM results)
    WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY record_source <> 'hospital_info', line_no) = 1
),
facts AS (
    -- With the name, state and other attributes of their facility.
    SELECT *
    FROM (SELECT * EXCLUDE (facility_name, state) FROM results WHERE is_loadable)
    JOIN measures USING (measure_id)
    JOIN facilities USING (facility_id)
),
worst_facts AS (
    SELECT *, row_number() OVER (ORDER BY ticks DESC, facility_id) AS national_rank
    FROM (SELECT * FROM facts WHERE is_reported
          QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY ticks DESC, measure_id) = 1)
),
first_facts AS (
    SELECT * FROM results WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, start_date ORDER BY line_no) = 1
),
latest_records AS (
    SELECT * FROM records WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, start_date
                               ORDER BY issued_at DESC NULLS LAST, record_id DESC) = 1
),
history AS (
    SELECT *
    FROM (SELECT * FROM latest_records
          UNION ALL
          SELECT * FROM first_facts ANTI JOIN latest_records USING (facility_id, measure_id, start_date))
    JOIN measures USING (measure_id)
),
load_attempts AS (
    -- Whether the current files, and the feeds in their place, could be loaded.
    SELECT from_feed, NOT EXISTS (
        SELECT 1 FROM (
            SELECT from_feed FROM all_results WHERE NOT is_loadable
            UNION ALL
            SELECT from_feed FROM all_results
            GROUP BY from_feed, facility_id, measure_id, start_date HAVING count(*) > 1
            UNION ALL
            SELECT from_feed FROM all_hospitals GROUP BY from_feed, facility_id HAVING count(*) > 1
            UNION ALL
            SELECT from_feed FROM all_hospitals
            WHERE facility_id IS NULL OR facility_name IS NULL OR state IS NULL OR has_bad_rating
            UNION ALL
            SELECT from_feed FROM all_results ANTI JOIN all_hospitals USING (from_feed, facility_id)
            GROUP BY from_feed, facility_id
            HAVING arg_min(facility_name IS NULL OR state IS NULL, coalesce(line_no, record_id))
        ) AS faults
        WHERE faults.from_feed = sources.from_feed
    ) AS published
    FROM (VALUES (false), (true)) AS sources(from_feed)
),
quality_violations AS (
    -- One count for each of the fifteen checks. Cleaning keeps every row, so the first three are 0.
    SELECT [0, 0, 0,
            count(*) FILTER (buckets <> 1),
            count(*) - count(facility_id) + (SELECT count(*) - count(facility_id) FROM hospitals),
            count(*) - count(DISTINCT [facility_id, measure_id]),
            (SELECT count(*) - count(DISTINCT [facility_id]) FROM hospitals),
            count(*) FILTER (is_reported AND (exact_predicted IS NULL OR exact_expected IS NULL)),
            (SELECT count(*) FROM results AS r
             ANTI JOIN hospitals AS h ON r.facility_id IS NOT DISTINCT FROM h.facility_id),
            count(*) FILTER (exact_ratio <= 0),
            count(*) FILTER (exact_predicted NOT BETWEEN 0 AND 100),
            count(*) FILTER (exact_expected NOT BETWEEN 0 AND 100),
            count(*) FILTER (number_of_discharges < 0),
            count(*) FILTER (number_of_readmissions > number_of_discharges),
            CASE WHEN count(DISTINCT [start_date, end_date]) = 1 AND bool_and(start_date < end_date) THEN 0 ELSE 1 END
           ] AS counts
    FROM results
),
csv_lines AS (
    -- `fields` is null where the quoting is bad.
    SELECT line_id, object_key, line_text, is_header,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
               [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY object_key) AS is_header,
                 CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS text
          FROM landing_lines
          WHERE (object_key ^@ 'raw/results/' OR object_key ^@ 'raw/hospitals/') AND ends_with(object_key, '.csv'))
),
csv_headers AS (SELECT object_key, coalesce(fields, []) AS header FROM csv_lines WHERE is_header),
csv_records AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS is_broken,
           [CASE WHEN NOT is_broken AND NOT list_contains(missing, field) THEN field END FOR field IN fields] AS cells
    FROM csv_lines JOIN csv_headers USING (object_key), tokens
    WHERE NOT is_header
)
