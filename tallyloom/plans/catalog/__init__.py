"""Publishers, magazines, subscribers and subscriptions: inserts, listings and reports."""
