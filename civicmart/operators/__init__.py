"""DataFrame operators of the job: survey, staging, geography and indicators."""
