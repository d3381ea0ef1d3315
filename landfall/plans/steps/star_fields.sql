SELECT row_no, cicid, i94port, i94mode, visatype FROM arrival_records
