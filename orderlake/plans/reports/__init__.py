"""Business reports on staging tables. Amounts are summed in cents; invalid amounts count as 0."""
