"""Platform usage and SLA monitoring."""
