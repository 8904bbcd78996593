"""Reports on the fact table and transaction activity.

Reports that accept ``fact`` use the stored table if provided, and derive it from source otherwise.
"""
