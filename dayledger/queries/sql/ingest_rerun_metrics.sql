-- uses: files=file_layout_routing, added=ingest_csv_files, quarantine=ingest_quarantine
SELECT run_no::INT AS run_no,
    (SELECT count(*) FROM files WHERE layout <> 'ignored') AS files,
    (SELECT coalesce(sum(records), 0)::BIGINT FROM files WHERE layout <> 'unsupported')
        AS normalized_rows_read,
    if(run_no = 1, (SELECT count(*) FROM added), 0) AS rows_inserted_new,
    (SELECT count(*) FROM raw_events) + (SELECT count(*) FROM added) AS raw_events_total,
    rejected AS rows_quarantined_this_run,
    (SELECT count(*) FROM dead_rows) + run_no * rejected AS dead_rows_total
FROM (
    SELECT unnest([1, 2]) AS run_no,
        (SELECT count(*) FROM quarantine) - (SELECT count(*) FROM dead_rows) AS rejected
)
