"""Run configuration: detection rules, column treatments and user-defined policies."""
