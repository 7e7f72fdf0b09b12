"""Modelled tables, reports and refresh plans built from the operators."""
