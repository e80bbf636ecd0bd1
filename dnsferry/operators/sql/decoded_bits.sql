-- Those of the column set_bits that are left once the two leading binary digits are dropped.
list_filter(set_bits, lambda n: n <= list_max(set_bits) - 2)
