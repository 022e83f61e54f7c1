-- uses: rebuilt=run_all_incremental
SELECT * FROM rebuilt
