SELECT row_no, coalesce(cicid, '') AS cicid, coalesce(i94port, '') AS i94port,
       coalesce(i94mode, '') AS i94mode, coalesce(visatype, '') AS visatype
FROM arrival_records
