"""Graph analysis of transfers between wallets."""
