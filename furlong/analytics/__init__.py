"""Reports on people, horses, racecourses and betting, built from historical race data."""
