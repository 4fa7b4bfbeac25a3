"""DataFrame operators, from cleaning customer records to estimating campaign costs."""
