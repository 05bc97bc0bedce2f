"""Column-level functions: time parsing, currency conversion and rule flags."""
