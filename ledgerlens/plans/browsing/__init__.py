"""Jobs for pagination, previews and dashboard metrics."""
