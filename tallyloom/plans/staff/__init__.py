"""Jobs for staff records and the employees table: cleaning, pay, test scores and rosters."""
