-- needs: daily_load_rollup
SELECT * FROM daily_load_rollup
