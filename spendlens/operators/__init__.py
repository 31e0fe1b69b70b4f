"""DataFrame-in, DataFrame-out operators; `account_id` is always a grouping key."""
