, reasons AS (
    SELECT s.parid, s.is_coop_parent_staged, m.eligible, m.assessed_av, m.exempt_av,
           [x FOR x IN [
               CASE WHEN starts_with(s.tax_class, '1') AND s.fmv > 5000000
                         AND (starts_with(s.bldg_class, 'A') OR starts_with(s.bldg_class, 'B') OR s.bldg_class = 'C0') THEN 'home' END,
               CASE WHEN starts_with(s.bldg_class, 'R') AND s.fmv >= 1000000
                         AND (s.bldg_class NOT IN ('R0', 'R9') OR contains(s.parid, '-U')) THEN 'condo' END,
               CASE WHEN contains(s.parid, '-U') AND s.fmv >= 1000000 THEN 'coop_unit' END
           ] IF x IS NOT NULL] AS criteria
    FROM staged s JOIN merged m ON m.parid = s.parid
)
SELECT parid, criteria,
       CASE WHEN len(criteria) = 0 THEN 'not_matched' WHEN is_coop_parent_staged THEN 'coop_parent'
            WHEN NOT eligible THEN 'fully_exempt'
            WHEN coalesce(assessed_av > 0 AND exempt_av * 100 >= assessed_av * 95, false) THEN 'incentive_kept'
            ELSE 'flagged' END AS outcome,
       eligible
FROM reasons
