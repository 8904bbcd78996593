"""Reconcile the ledger internally and with the fact, the operational system and other networks."""
