WITH {current_figures}
SELECT number, year, series, value, period, received_at, first_period FROM newest
