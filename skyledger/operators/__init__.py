"""DataFrame -> DataFrame operators.  Keys, orderings, measures, clocks and
zones are arguments; only ``skyledger.plans`` knows the weather tables."""
