"""Jobs for managing online users."""
