-- $1 / $2 in units of 1 / $3, halves away from zero, in whole-number arithmetic.
sign($1) * ((2 * $3 * abs($1) + $2) // (2 * nullif($2, 0))) / $3::DOUBLE
