"""Machine learning jobs on stored activity data: clustering, forecasting, scoring and recommendations."""
