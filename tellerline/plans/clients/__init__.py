"""Jobs for clients, their holdings and their status."""
