-- The byte table of CRC-32, from its reversed polynomial 0xEDB88320.
SELECT list_transform(range(256), lambda byte:
           list_reduce(range(8), lambda crc, bit: xor(crc >> 1, (crc & 1) * 3988292384), byte)) AS remainders
