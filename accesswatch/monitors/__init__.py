"""Rules, result messages and backfills for the four built-in monitors."""
