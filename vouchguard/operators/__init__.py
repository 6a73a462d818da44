"""Generic DataFrame operators with no referral-specific logic."""
