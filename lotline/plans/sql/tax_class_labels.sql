SELECT parid,
       CASE tax_class WHEN '1' THEN 'Class 1 — 1-3 family homes'
                      WHEN '1A' THEN 'Class 1A — small residential' WHEN '1B' THEN 'Class 1B — small residential'
                      WHEN '1C' THEN 'Class 1C — small residential' WHEN '1D' THEN 'Class 1D — small residential'
                      WHEN '2' THEN 'Class 2 — rentals, co-ops & condos' WHEN '2A' THEN 'Class 2A — 4-6 unit rental'
                      WHEN '2B' THEN 'Class 2B — 7-10 unit rental' WHEN '2C' THEN 'Class 2C — co-op/condo, 2-10 units'
                      WHEN '3' THEN 'Class 3 — utility property' WHEN '4' THEN 'Class 4 — commercial'
                      ELSE 'Class ' || tax_class END AS tax_class_label
FROM properties
