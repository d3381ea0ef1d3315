-- Which fact gets which factid is open.
-- uses: build_fact
SELECT * FROM build_fact
