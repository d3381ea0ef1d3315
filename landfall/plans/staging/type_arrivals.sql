-- uses: extract_rows
SELECT row_no, cicid_int AS cicid, i94cit_int AS i94cit, i94res_int AS i94res,
       i94mode_int AS i94mode, i94bir_int AS i94bir, i94visa_int AS i94visa, admnum_int AS admnum,
       arrival_date, departure_date, filed_date, admitted_until,
       coalesce(dtaddto = 'D/S', false) AS open_ended,
       port AS i94port, visa AS visatype, arrival_month,
       (r.cicid IS NOT NULL AND cicid_int IS NULL)::INT
           + (r.i94cit IS NOT NULL AND i94cit_int IS NULL)::INT
           + (r.i94res IS NOT NULL AND i94res_int IS NULL)::INT
           + (r.i94mode IS NOT NULL AND i94mode_int IS NULL)::INT
           + (r.i94bir IS NOT NULL AND i94bir_int IS NULL)::INT
           + (r.i94visa IS NOT NULL AND i94visa_int IS NULL)::INT
           + (r.admnum IS NOT NULL AND admnum_int IS NULL)::INT
           + (arrdate IS NOT NULL AND arrival_date IS NULL)::INT
           + (depdate IS NOT NULL AND departure_date IS NULL)::INT
           + (dtadfile IS NOT NULL AND filed_date IS NULL)::INT
           + (nullif(dtaddto, 'D/S') IS NOT NULL AND admitted_until IS NULL)::INT
           AS unreadable_count
FROM extract_rows r
