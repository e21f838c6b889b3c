-- The readings with t, which counts calendar months.
SELECT *, mesdatper // 100 * 12 + mesdatper % 100 - 1 AS t FROM indicator_readings
