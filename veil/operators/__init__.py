"""Distributed operators: profiling, the guard, the ledger, audits, uploads."""
