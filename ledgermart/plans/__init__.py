"""DataFrame plans for the transaction fact table: dimension keys, charge rules and assembly."""
