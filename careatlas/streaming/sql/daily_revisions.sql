-- uses: valid_revisions
SELECT make_timestamp(epoch_us(r.revised_at))::DATE AS revised_day,
       coalesce(v.category, 'invalid') AS category,
       count(*) AS revisions,
       count(DISTINCT lpad(fips_st_cnty, 5, '0')) FILTER (length(fips_st_cnty) BETWEEN 1 AND 5)
           AS counties,
       count(*) FILTER (r.new_value IS NULL) AS withdrawals,
       count(*) FILTER (epoch_us(r.received_at) - epoch_us(r.revised_at) > 86400000000)
           AS late_revisions
FROM (SELECT DISTINCT * FROM measure_revisions) AS r
LEFT JOIN valid_revisions AS v USING (revision_id)
GROUP BY 1, 2
