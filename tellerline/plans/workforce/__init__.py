"""Jobs for employee and department data."""
