-- The extract and the feed in one relation, each raw field beside the value that it reads as.
WITH stacked AS (
    SELECT 'extract' AS origin, * FROM arrival_records
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM arrival_feed
), numbers AS (
    SELECT *,
           try_cast(regexp_extract(
               COLUMNS('^(cicid|i94(yr|mon|cit|res|mode|bir|visa)|...date|biryear|admnum|fltno)$'),
               '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS "\1_int"
    FROM stacked
)
SELECT *,
       coalesce(i94port, '') AS port,
       coalesce(visatype, '') AS visa,
       coalesce(i94mode_int = 1, false) AS by_air,
       CASE WHEN arrdate_int BETWEEN -94962 AND 87658
            THEN DATE '1960-01-01' + arrdate_int::INT END AS arrival_date,
       CASE WHEN depdate_int BETWEEN -94962 AND 87658
            THEN DATE '1960-01-01' + depdate_int::INT END AS departure_date,
       CASE WHEN regexp_full_match(dtadfile, ' *(1[7-9]|2[01])[0-9]{6} *')
            THEN try_strptime(trim(dtadfile, ' '), '%Y%m%d')::DATE END AS filed_date,
       CASE WHEN regexp_full_match(dtaddto, ' *[0-9]{4}(1[7-9]|2[01])[0-9]{2} *')
            THEN try_strptime(trim(dtaddto, ' '), '%m%d%Y')::DATE END AS admitted_until,
       coalesce(strftime(arrival_date, '%Y-%m'), 'unknown') AS arrival_month
FROM numbers
