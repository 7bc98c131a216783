SELECT count(*) FILTER (WHERE assessed_av IS NULL) AS no_match,
       count(*) FILTER (WHERE assessed_av = 0) AS zero_assessed,
       count(*) FILTER (WHERE assessed_av > 0 AND exempt_av = 0) AS no_exemption,
       count(*) FILTER (WHERE assessed_av > 0 AND exempt_av > 0 AND exempt_av * 100 < assessed_av * 95) AS partial_exemption,
       count(*) FILTER (WHERE assessed_av > 0 AND exempt_av * 100 >= assessed_av * 95) AS fully_exempt
FROM merged
