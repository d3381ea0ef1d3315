-- uses: daily_port_traffic
SELECT i94port, arrival_date, arrivals,
       (lag(arrivals, 7) OVER by_day + lag(arrivals, 14) OVER by_day
           + lag(arrivals, 21) OVER by_day + lag(arrivals, 28) OVER by_day) / 4 AS baseline
FROM daily_port_traffic
WINDOW by_day AS (PARTITION BY i94port ORDER BY arrival_date)
QUALIFY arrivals >= 5 AND arrivals > 3 * baseline
