-- uses: extract_rows
SELECT i94cit_int AS country_code, visa AS visatype, count(*) AS due,
       count(*) FILTER (departure_date > admitted_until) AS left_late,
       count(*) FILTER (departure_date IS NULL) AS no_departure,
       (left_late + no_departure) / due AS overstay_rate,
       avg(departure_date - admitted_until) FILTER (departure_date > admitted_until)
           AS mean_days_late
FROM extract_rows
WHERE admitted_until >= arrival_date AND admitted_until < DATE '2017-03-31'
GROUP BY i94cit_int, visa
