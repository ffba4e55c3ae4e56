"""Column functions shared by the operators: money, time zones and keys."""
