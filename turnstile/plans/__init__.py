"""The seven ridership reports and the jobs that publish them."""
