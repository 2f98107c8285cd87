"""Models that classify pages and impute missing values in company records."""
