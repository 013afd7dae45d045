WITH {current_figures}
SELECT number, year, series, value, footnotes, source, period, load_id FROM newest
