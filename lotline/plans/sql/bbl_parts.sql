SELECT parid, CAST(bbl // 1000000000 AS INTEGER) AS boro, CAST((bbl // 10000) % 100000 AS INTEGER) AS block,
       CAST(bbl % 10000 AS INTEGER) AS lot,
       CAST(bbl // 1000000000 AS VARCHAR) || '-' || lpad(CAST((bbl // 10000) % 100000 AS VARCHAR), 5, '0') || '-'
           || lpad(CAST(bbl % 10000 AS VARCHAR), 4, '0') AS bbl_label
FROM merged
