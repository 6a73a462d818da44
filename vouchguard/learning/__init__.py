"""Jobs that train and apply models on referral data."""
