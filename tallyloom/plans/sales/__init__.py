"""Loading, order intake and reports for customers, employees, products, orders and line items."""
