-- Census rows of 2019 (year code 12) and ages 15 and over (age codes 4 to 18).
SELECT SUMLEV, STATE, COUNTY, STNAME, CTYNAME, YEAR, AGEGRP, TOT_POP, TOT_MALE, TOT_FEMALE, WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE, AA_MALE, AA_FEMALE, NA_MALE, NA_FEMALE, TOM_MALE, TOM_FEMALE
FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
