SELECT * FROM $area_growth
