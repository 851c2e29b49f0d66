-- The records of the maintenance system with their metadata entries and the times in their strings.
-- uses: records
SELECT *,
    map_from_entries([
        (s.key, try_cast(regexp_extract(s.value, '\d{10,}') AS BIGINT))
        FOR s IN map_entries(strings)
    ]) AS times,
    [
        {key: e.key, value: CASE
            WHEN regexp_full_match(e.value, '/Date\(\d{12,}\)/') AND times[e.key] < 253402300800000
            THEN replace(strftime(epoch_ms(times[e.key]), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '')
            ELSE e.value END}
        FOR e IN texts
        IF e.key NOT IN ('__metadata', 'sourceTableRaw') AND NOT starts_with(e.key, 'to_')
    ] || [{key: 'sourceTableRaw', value: raw_table}] AS entries
FROM records
WHERE raw_db = 'sap-extract'
