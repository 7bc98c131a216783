SELECT s.parid, a.assessed_av, a.exempt_av FROM staged s LEFT JOIN assessment a ON a.parid = s.parid
