from cardledger.cli import main

main()
