SELECT * FROM ${case_outcomes}
